"""Streaming versions of the jobs. They use no watermark, so late-arriving rows are never dropped."""
