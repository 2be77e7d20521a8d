"""End-to-end jobs that read inputs from paths, compose operators and models, and write outputs."""
