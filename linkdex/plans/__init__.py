"""End-to-end jobs: they take input and output locations and write results."""
