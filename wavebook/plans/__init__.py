"""End-to-end jobs. Each reads its inputs, persists its output and is safe to rerun."""
