"""Patient identity resolution across multiple registrations."""
