"""Operators that turn a web-scale text corpus into training data for language models.

Cleaning: ``url_filter``, ``language_id``, ``near_duplicates``, ``decontamination``, ``secret_scan``
and ``licenses``. Search: ``top_k``. Storage: ``warc`` with ``capture_index``, ``packing`` and
``token_files``. ``plans`` runs each of them over a folder of tables.

Each operator reads only the columns listed in its docstring, so extra columns never conflict.
"""
