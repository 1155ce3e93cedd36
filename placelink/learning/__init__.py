"""Jobs that train models on review verdicts, tags and known links."""
