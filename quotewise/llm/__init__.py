"""Operators that turn a raw text corpus into training data.

Every operator takes DataFrames and returns DataFrames, works on whole texts
and whole tables, and keeps its intermediate tables in the folder named by
`spark.checkpoint.dir`. Words are maximal runs of characters other than space
and U+0009 to U+000D throughout.
"""
