"""DataFrame -> DataFrame operators: vocabulary, sequences, graph, continuation, statistics."""
