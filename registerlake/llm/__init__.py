"""Operators that prepare text, pages, vectors and chats as training data."""
