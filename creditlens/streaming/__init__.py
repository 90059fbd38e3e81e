"""Structured Streaming versions of the intake jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and runs with ``availableNow`` so one call processes
everything that has landed and stops; calling it again with the same
checkpoint resumes where it left off.
"""
