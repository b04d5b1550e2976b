"""Pick-and-place yield: the daily customer export and analyses of the same metrics."""
