"""Sources and sinks: declared schemas, loaded tables, CSV drops and the
layered table store."""
