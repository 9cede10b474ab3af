"""Send bulk requests to the tracker and record its responses."""
