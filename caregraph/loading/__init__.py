"""Jobs that load export files into the graph, individually or together in one restartable run."""
