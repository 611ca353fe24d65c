"""DataFrame-in, DataFrame-out operators over the event tables."""
