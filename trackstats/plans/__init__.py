"""The domain layer: cleaning, entity tables, reports, jobs and models."""
