"""End-to-end batch jobs. Each publishes in a single commit, so an interrupted job is safe to rerun."""
