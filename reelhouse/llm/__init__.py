"""Operators that turn raw text into training data: cleaning, deduplication, formatting and packing."""
