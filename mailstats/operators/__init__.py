"""DataFrame-to-DataFrame operators: recipients, words, reports, graph, duplicates, classifier."""
