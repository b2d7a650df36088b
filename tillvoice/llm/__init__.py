"""Text corpus preparation for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore its other columns. Those that
evaluate each text independently are column functions, which work on any string column. Throughout,
null text is treated as empty and invalid UTF-8 bytes are treated as U+FFFD.
"""
