"""The jobs that load the film-rental warehouse, from source through staging and core to marts."""
