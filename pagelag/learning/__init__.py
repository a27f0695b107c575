"""Machine learning models that predict page changes and recommend links and categories."""
