"""End-to-end jobs that read text input and write a report."""
