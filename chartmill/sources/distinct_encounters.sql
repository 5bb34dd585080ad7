-- Encounters with white space stripped and wholly equal rows counted once.
SELECT DISTINCT as_stripped(COLUMNS(*)) FROM encounters
