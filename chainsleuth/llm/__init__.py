"""Preparation of text corpora for language-model training, as Spark jobs.

* ``blocks``      - word tables of whole texts, built per Arrow block inside tasks.
* ``graph``       - storage of shared intermediate tables and connected components.
* one module per operator: ``mixing``, ``secrets``, ``toxicity``, ``decontamination``,
  ``sharding``, ``line_chunks``, ``licences``, ``simhash``, ``embedding_links``, ``suffix_tree``,
  ``quality``, ``filter_audit``, ``codebooks``.
* ``queries``     - the operators applied to the tables of a data folder.
"""
