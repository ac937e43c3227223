"""Transform nested course plans into flat tables for analysis and static pages for students."""
