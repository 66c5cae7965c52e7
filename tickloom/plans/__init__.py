"""Query plan helpers shared by the operators, mainly to avoid data skew caused by a hot symbol."""
