"""End-to-end jobs that read inputs and publish to an output directory. Each is safe to interrupt and rerun."""
