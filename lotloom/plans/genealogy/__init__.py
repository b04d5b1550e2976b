"""Material genealogy: trace how quality issues propagate between orders through the lots they consume."""
