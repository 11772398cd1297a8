"""Query plan utilities that keep partitions balanced under data skew."""
