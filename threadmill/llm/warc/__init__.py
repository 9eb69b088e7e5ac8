"""Write pages to web archives (WARC 1.1), read their records and index the captures."""
