"""Preparing training text: sharding, filtering, de-duplication and token output.

Each module holds one operation on a corpus of documents, with its own general
interface; ``queries`` applies them to whole tables with production settings.
Nothing else in the library depends on this package.
"""
