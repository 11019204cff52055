"""Jobs that read the feeds as streams."""
