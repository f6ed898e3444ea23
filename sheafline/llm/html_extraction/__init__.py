"""Main text extraction from web pages, using a minimum cut to separate content from boilerplate.

``blocks`` parses a page into text blocks, ``evidence`` and ``classifier`` score each block,
``min_cut`` finds the minimum-cost labelling, and ``extraction`` applies the pipeline to a DataFrame.
"""
