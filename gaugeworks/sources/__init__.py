"""Sources and sinks: table loading, uploaded CSV lines, workbooks and result writers."""
