"""Jobs that read input tables from a ``source``, apply operators and return a DataFrame.

Jobs that persist results take an ``output`` folder, defaulting to a new one in the shared folder.
Jobs that call a language model take a ``model``, defaulting to a dry run with a stub.
"""
