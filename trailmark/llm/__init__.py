"""Operators that turn raw documents, web pages and embeddings into training data.

Each module holds one operator with its own general interface and, at its
end, the job that applies it to a whole table.
"""
