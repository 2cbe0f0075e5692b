"""Tests for PII masking. All names, email addresses and phone numbers are synthetic."""

from functools import partial
from hashlib import sha256

from tests.builders import evaluate_column_function
from tillhouse.functions.masking import mask_email, mask_name, mask_phone


def _assert_masks(spark, mask_fn, expected: dict) -> None:
    assert evaluate_column_function(spark, mask_fn, "string", expected) == list(
        expected.values()
    )


def test_mask_name_keeps_first_code_point_of_each_word(spark):
    expected = {
        "Ada  King": "A*** K***",
        " x ": "x***",
        "Ada B.\tKing　": "A*** B*** K***",
        "😀da $1": "😀*** $***",
        " \n": "",
        "": "",
        None: None,
    }
    _assert_masks(spark, mask_name, expected)


def test_mask_email_splits_on_first_at_sign(spark):
    expected = {
        "abc@example.com": "ba7816bf8f01@example.com",
        "abc": "ba7816bf8f01@",
        "abc@x@y": "ba7816bf8f01@x@y",
        "@x": "e3b0c44298fc@x",
        None: None,
    }
    _assert_masks(spark, mask_email, expected)


def test_mask_email_prepends_salt_to_unmodified_local_part(spark):
    expected = {" Åda@x": sha256("pepper Åda".encode()).hexdigest()[:12] + "@x"}
    _assert_masks(spark, partial(mask_email, salt="pepper"), expected)


def test_mask_phone_fully_masks_numbers_without_separators(spark):
    expected = {
        "+91 70000 10000": "+91 XXXXX XXXXX",
        "7000010000": "XXXXX",
        " 7000010000\n": "XXXXX",
        " ": "",
        None: None,
    }
    _assert_masks(spark, mask_phone, expected)
