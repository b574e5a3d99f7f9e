"""Jobs: analyses run over a folder of tables, and multi-step runs that write results."""
