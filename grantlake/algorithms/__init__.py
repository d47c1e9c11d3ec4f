"""Generic distributed graph, vector and evaluation algorithms used by the patent operators."""
