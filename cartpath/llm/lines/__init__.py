"""Line-level deduplication: remove blocks of lines that also appear in an earlier document."""
