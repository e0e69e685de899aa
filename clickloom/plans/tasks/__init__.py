"""Analysis tasks: parameter parsing, session selection and cross-task reports."""
