"""End-to-end batch jobs, each with a single entry point that reads its inputs and writes its outputs."""
