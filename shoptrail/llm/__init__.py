"""Operators that turn raw text, pages and chats into training data for language models.

The rest of shoptrail does not depend on this package.
"""
