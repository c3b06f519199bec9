"""Model training, inference, selection and explainability, built on MLlib."""
