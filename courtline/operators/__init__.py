"""DataFrame -> DataFrame operators that the jobs in ``courtline.plans`` compose."""
