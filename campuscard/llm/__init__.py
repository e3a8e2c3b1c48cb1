"""Preparation of text collections for language-model training.

Each module holds one operator on a table of documents (or vectors, or files):
``exact_dedup``, ``near_duplicates`` and ``passages`` find repeated text,
``toxicity``, ``language`` and ``personal_data`` judge text, ``licenses`` finds
licence notices, ``mixing`` and ``packing`` compose training data and
``neighbours`` searches vectors.  ``jobs`` runs each over a folder of tables.
"""
