"""Models trained on hot-tier exam data: vocabulary, identities, blood profiles and demand."""
