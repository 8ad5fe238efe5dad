"""Streaming jobs that incrementally update a stored table as files arrive in a folder.

Each run resumes where the last one ended and stops once all available files are processed; with an
``interval``, such as ``"1 minute"``, it keeps polling instead. Late data is never dropped, and a restart
after a failure neither loses nor duplicates rows.
"""
