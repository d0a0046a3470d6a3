"""Operators that turn crawled text into training data, and the jobs that apply them."""
