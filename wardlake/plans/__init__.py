"""Multi-layer pipelines in which each layer reads the persisted output of the previous one."""
