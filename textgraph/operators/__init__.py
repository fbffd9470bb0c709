"""DataFrame -> DataFrame operators: entities, search, graph, classification, ordering."""
