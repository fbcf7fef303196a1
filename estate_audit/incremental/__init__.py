"""Tables updated incrementally, one batch at a time, without rereading earlier batches."""
