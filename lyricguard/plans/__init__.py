"""End-to-end jobs: each reads a folder of tables and returns a result DataFrame.

Every job takes ``(spark, source_dir)``; what it stores goes to the session's
workspace (see ``lyricguard.sources.workspace``).
"""
