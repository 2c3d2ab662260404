"""Jobs that read and write the warehouse. Each is audited and safe to rerun after a failure."""
