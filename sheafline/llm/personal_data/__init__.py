"""Personal data (PII) detection using patterns and a skip-chain conditional random field (CRF).

``patterns`` detects PII by format. ``graphs`` builds a graph of the names and numbers in a text,
``crf`` implements inference and training, ``examples`` generates the default training data, and
``tagging`` applies the pipeline to a DataFrame.
"""
