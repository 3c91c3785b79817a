"""Operators that prepare documents for training language models, and the queries over them."""
