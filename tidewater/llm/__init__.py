"""Operators that turn raw documents, pages and vectors into language-model training data."""
