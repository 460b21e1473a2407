"""Table definitions, one module per layer: source, staging, core, report and audit."""
