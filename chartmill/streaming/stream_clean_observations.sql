-- The transformed observations once the whole stream has arrived.
-- uses: distinct_observations
SELECT * FROM distinct_observations
