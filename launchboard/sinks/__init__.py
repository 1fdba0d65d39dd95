"""Report sinks: the CSV release calendar and the Markdown release digest."""
