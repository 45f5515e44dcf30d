"""Streaming jobs that process the input tables incrementally as files arrive.

Each call processes all available input and returns the current result. Calling it again with the
same ``output`` resumes where it left off, without losing or duplicating rows.

Filings can be corrected and redelivered months late, and no late data may be dropped, so state
cannot be bounded by a watermark. Small state (post IDs, counts per window, a few fields per filing)
is kept on disk in Spark's RocksDB state store. When state is as large as the input (every document
ever seen), the stored output serves as the state, and each batch reads only the months it affects.
"""
