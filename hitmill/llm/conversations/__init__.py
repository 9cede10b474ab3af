"""Conversation repair: find the minimum-cost edits that make turns alternate, using bidirectional search."""

from hitmill.llm.conversations.edits import EditCosts
from hitmill.llm.conversations.repair import repair_conversations
from hitmill.llm.conversations.report import repair_report

__all__ = ["EditCosts", "repair_conversations", "repair_report"]
