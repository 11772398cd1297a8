"""Web archives (WARC): writing pages, reading records and assembling captures."""
