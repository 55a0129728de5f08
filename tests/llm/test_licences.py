"""Licences named in sentences that training never saw, all made up for the test or quoted from standard notices."""

import pytest

from cohortspark.llm import licences

SENTENCES = {
    "Our code may be copied under the MIT License.": "MIT",
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED": "MIT",
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software\nand associated documentation files": "MIT",
    "This library is covered by the GNU General Public License, version 2.": "GPL-2.0",
    "The program is free software under the GNU GPL v3.": "GPL-3.0",
    "This library is free under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "The server is licensed under the GNU Affero General Public License v3.0.": "AGPL-3.0",
    "All figures are licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "The photos are under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
    "Article text is shared under CC BY 4.0.": "CC-BY-4.0",
    "This page is licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Parts are subject to the Mozilla Public License 1.1.": "MPL-1.1",
    "This module is under the Apache Software License, Version 1.1.": "Apache-1.1",
    "Licensed to you under the Apache License, Version 2.0 (the License)": "Apache-2.0",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "The data set is released under CC0 1.0 Universal.": "CC0-1.0",
    "The scripts are under the ISC License.": "ISC",
    "Redistribution and use in source and binary forms, with or without modification, are permitted.": "BSD",
    "This code is not licensed under the MIT License.": "unknown",
    "He lost his fishing license in 2.0 seconds.": "unknown",
    "This tool is released under the Eclipse Public License 2.0.": "unknown",
    "The general public needs no license here.": "unknown",
}


@pytest.fixture(scope="module")
def found(spark):
    texts = [*SENTENCES, None, "", "No such word here.", f"One day it rained. {list(SENTENCES)[0]} Then the sun came out.\n\nThe end"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, licence string")
    return {(r.id, r.paragraph): r.licence for r in licences.find_licences(docs).collect()}


def test_unseen_sentences(found):
    assert {text: found.get((k, 0)) for k, text in enumerate(SENTENCES)} == SENTENCES


def test_notice_inside_a_text_and_texts_without_one(found):
    assert {key: name for key, name in found.items() if key[0] >= len(SENTENCES)} == {(len(SENTENCES) + 3, 1): "MIT"}


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
