"""Training-data operators over document, page and embedding tables.

Each module holds one operator with a general DataFrame interface;
``tessera.llm.jobs`` applies them to whole tables below one root folder.
"""
