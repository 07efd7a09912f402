"""End-to-end pipelines that chain the individual jobs."""
