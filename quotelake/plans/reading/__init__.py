"""Jobs that read from a store: history requests, overviews and table views."""
