"""End-to-end jobs. Each takes its inputs and an output directory, and writes its results under that directory."""
