"""Collaborative filtering on Spark for the players and games of a web portal.

Each package depends only on those listed before it:

- ``functions``: column expressions and numpy kernels
- ``runtime``: size limits, shared storage and shipping code to executors
- ``operators``: DataFrame transformations
- ``sources``: readers and writers
- ``experiments``: trials and hyperparameter sweeps
- ``plans`` and ``streaming``: batch and streaming jobs
- ``llm``: optional operators that prepare text for training language models
"""
