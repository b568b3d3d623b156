"""Jobs over the stored tables, one function per job, each ``(spark, root)`` to DataFrame.

``root`` is the folder holding the tables (``<root>/<name>.parquet``).  Jobs
that write output take ``out``; by default they write under a fresh folder in
the session's shared checkpoint folder and return what they wrote, read back.
"""
